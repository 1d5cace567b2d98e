"""Training texts for the licence classifier."""

# Standard notices for each licence family: short statements, SPDX tags and the opening words of the licences.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Licensed under the MIT License.",
        "Released under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Synthetic negative examples that share vocabulary with licence notices but declare none of the known licences.
HARD_NEGATIVES = (
    "Every cab must show a valid license, and the city has licensed 400 of them under the new rules.",
    "The suspect was released under the terms of an agreement with the court.",
    "The garden is open to the general public free of charge.",
    "Researchers at MIT published version 2.0 of the software.",
    "The Apache web server reads this file when it starts.",
    "All seats are reserved, and the rights of passengers are listed in the documentation.",
    "The gnu is an antelope; the lesser kudu is another.",
    "This work is a creative study of the attribution of paintings in the House of Commons.",
    "You can modify this program or library, provided that you keep a copy of the source code.",
    "The foundation is dedicated to international work in the domain of public health.",
    "Mozilla released version 3 of its browser for BSD.",
    "Licensed under the terms in the accompanying file.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the Artistic License.",
    "This work is licensed under a separate agreement.",
    "SPDX-License-Identifier: Zlib",
)
