"""Reference text used to train the license classifier and to check its predictions."""

UNKNOWN_LICENSE = "unknown"

# Per license family: names used in notices, SPDX tags and excerpts from the standard license text.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        "Apache License",
        "Apache 2.0 License",
        "Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
    ),
    "BSD": (
        "BSD License",
        "BSD-style license",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "EPL": (
        "Eclipse Public License",
        "SPDX-License-Identifier: EPL",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0",
        "dedicated to the public domain",
        "released into the public domain",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher",
    ),
}

# Text that resembles a license notice but matches none of the families above.
HARD_NEGATIVES = (
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "European Union Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "SPDX-License-Identifier: Zlib",
    "a driving license is required",
    "the museum is open to the general public free of charge",
    "all seats are reserved",
    "the rights of all people",
    "a professor at MIT",
    "an Apache server runs the software",
    "the creative work of the House of Commons",
    "the domain was released by its owner",
)

# Phrases that commonly precede or follow a license name.
NOTICE_PREFIXES = (
    "",
    "License:",
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under a",
    "This work is licensed under the",
    "Distributed under the terms of the",
    "Copyright (c) the authors.",
)
NOTICE_SUFFIXES = (
    "",
    "",
    "version 2",
    "Version 2.0",
    "version 3",
    "3.0",
    "4.0",
    "See the LICENSE file.",
)
