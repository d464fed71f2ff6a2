"""Usual wordings of licence notices, by licence family."""

#: Names by which notices refer to each family.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GPL-3.0", "GNU GPL v2"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "LGPL-3.0", "GNU LGPL"],
    "AGPL": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal public domain dedication"],
}

#: Licences of no family above; notices that name them are unknown.
OTHER_NAMES = [
    "Artistic License 2.0", "zlib License", "ISC License", "Boost Software License 1.0", "Academic Free License 3.0",
    "European Union Public Licence 1.2", "Common Development and Distribution License 1.0", "Microsoft Public License",
    "Python Software Foundation License, version 2", "SIL Open Font License 1.1", "Q Public License", "IBM Public License 1.0",
]

#: Sentences around those names.
REFERENCES = [
    "Released under the {}.",
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "SPDX-License-Identifier: {}",
    "See the {} for details.",
]

#: Paragraphs of the notices themselves.
NOTICES = {
    "MIT": [
        "MIT licensed.",
        "Licensed under MIT.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "BSD licensed.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC0": [
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this "
        "work to the public domain worldwide.",
    ],
}

#: Legal sentences that name no licence family.
OTHERS = [
    "All rights reserved.",
    "Copyright the authors. All rights reserved.",
    "You may not copy or distribute this document without written permission.",
    "A license is required to drive a car or to sell food in public.",
    "This software is provided under a commercial license agreement.",
    "The general public may use the source of the river free of charge.",
    "See the terms of use and the privacy notice for details.",
    "The foundation released version 2.0 of its report under the new terms.",
]
