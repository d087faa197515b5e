"""Reference texts for license classifier training and template matching."""

# Standard notices and opening grant clauses of well-known licenses, by family.
TEMPLATES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Distributed under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}

# SPDX identifiers that do not start with their family name.
FAMILY_ALIASES = {"CC0": "public-domain", "Unlicense": "public-domain", "0BSD": "BSD"}

# Notice format strings, filled with the names below to generate unknown-class examples.
NOTICE_FORMS = [
    "Licensed under the {} License.",
    "Licensed under the {} License, Version 2.0.",
    "Released under the {} License.",
    "Distributed under the terms of the {} Public License, version 3.",
    "This work is licensed under the {} License, version 1.0.",
    "Use of this software is governed by the {} license agreement.",
    "SPDX-License-Identifier: {}",
]
OTHER_LICENSES = ["Artistic", "Boost", "Eclipse", "European Union", "Open Font", "zlib"]

# Opening phrases that apply to notices of any family.
OPENINGS = ["Licensed", "Released", "Distributed", "Available", "This work is licensed"]

# Opening phrases that negate a notice.
DENIALS = [
    "Not licensed",
    "This work is not licensed",
    "This code is not released",
    "It is no longer available",
    "It was never distributed",
]

# Synthetic sentences that use license vocabulary but grant no rights.
HARD_NEGATIVES = [
    "She lost her driving license and now takes public transport to work.",
    "The restaurant is licensed to sell wine, and all tables are reserved.",
    "A professor at MIT released version 2.0 of the study to the general public.",
    "The Apache helicopter flew under the bridge without permission.",
    "Human rights groups and the foundation published a free report.",
    "Mozilla released a new version of its software, and the source code is 4.0 times as large.",
    "The gnu is a creative animal that may not use the commons.",
    "Copy this file to any folder and modify it under the terms you choose.",
    "Der Zug kommt mit dem Wagen, und wir fahren mit.",
]
