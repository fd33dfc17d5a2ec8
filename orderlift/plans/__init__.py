"""Analyses implemented as DataFrame transformations. They neither read inputs nor write results.

Most start from one of two tables:

* *joined orders*, from ``audience.build_joined_orders``: each order with its customer's arm;
* *customer months*, from ``months.customer_months``: one row per customer, arm and month.

Ids and labels are compared as exact strings. Input rows are never deduplicated, so the orders of a
customer who is registered or assigned twice count twice; ``quality`` measures that join fan-out.
"""
