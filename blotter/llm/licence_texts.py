"""Notice templates, hard negatives and stop words for the licence classifier."""

# Standard notices and well-known sentences from each family's public licence texts.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Distributed under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form "
        "without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ),
}

# Synthetic sentences that use licence vocabulary but grant nothing, to train the unknown class.
HARD_NEGATIVES = (
    "The bar lost its license under the new law.",
    "She is licensed to practise medicine under the laws of the state.",
    "The general public may visit the gardens free of charge.",
    "He studied at MIT and later worked for a software foundation.",
    "The Apache helicopter flew under the bridge.",
    "All seats are reserved, and we know our rights.",
    "Version 2.0 of this program is available, and version 3.0 will be published soon.",
    "A gnu was released into the wild.",
    "The House of Commons debated creative work and international attribution.",
    "You may obtain a copy of the form at the public library.",
    "Permission is granted to park here provided that the conditions are met.",
    "Licensed under the terms of a private agreement.",
    "This work is distributed under a custom license.",
    "The source code of the Mozilla browser is in this file.",
    "The domain of this function is the set of all binary forms.",
    "SPDX-License-Identifier: NOASSERTION",
)

# N-grams consisting only of these words carry no licence signal.
STOP_WORDS = (
    "a an and any are as at be by can for from has in into is it may no of on or that the this to "
    "was with you"
).split()
