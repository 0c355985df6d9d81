"""Wordings by which texts state their licence.

Each has a label, the wording, and the phrases that must occur in it word by word.
"""

#: Short phrases that count wherever they stand.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Longer notices, which may differ in some words. What states a licence with a longer name also counts
#: for the shorter name in it, as CC BY-NC-SA does for CC BY-NC.
NOTICES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
     ["free of charge", "without restriction"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0", ["apache org licenses"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
     ["free software", "general public license"]),
    ("lgpl", "under the terms of the GNU Lesser General Public License", ["lesser general public license"]),
    ("agpl", "under the terms of the GNU Affero General Public License", ["affero general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", ["source and binary forms"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ["cc by nd"]),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", ["cc by nc sa"]),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", ["cc by nc nd"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights",
     ["waived all copyright"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["public domain"]),
    ("apache-2.0", "Apache License 2.0", ["apache license 2 0"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee"]),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License", ["eclipse public license"]),
    ("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
             "original software", ["altered source versions"]),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0", ["boost software license"]),
    ("gfdl", "under the terms of the GNU Free Documentation License", ["free documentation license"]),
    ("cc0", "creativecommons.org/publicdomain/zero", ["creativecommons org publicdomain zero"]),
]

#: Creative Commons licences: label, the part of the address that names the licence, and its full name.
CREATIVE_COMMONS = [
    ("cc-by", "by", "Attribution"),
    ("cc-by-sa", "by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]
for _label, _part, _name in CREATIVE_COMMONS:
    for _text in (f"creativecommons.org/licenses/{_part}", f"Creative Commons {_name}"):
        NOTICES.append((_label, _text, [_text]))

#: Identifiers in the first lines of source files. A longer one, such as GPL-2.0-only, counts for the one it begins with.
IDENTIFIERS = [
    ("agpl", "AGPL"), ("apache-2.0", "Apache-2.0"), ("bsd", "BSD"), ("bsl-1.0", "BSL-1.0"), ("cc0", "CC0"), ("epl", "EPL"),
    ("gfdl", "GFDL"), ("gpl", "GPL"), ("isc", "ISC"), ("lgpl", "LGPL"), ("mit", "MIT"), ("mpl-2.0", "MPL-2.0"),
    ("unlicense", "Unlicense"), ("zlib", "Zlib"),
]
for _label, _name in IDENTIFIERS:
    NOTICES.append((_label, f"SPDX-License-Identifier: {_name}", [f"spdx license identifier {_name}"]))
