"""Built-in templates for common licences. Use full licence texts to distinguish more of them."""

from pyspark.sql import DataFrame, SparkSession

from creditcue.llm.licenses import TEMPLATE_SCHEMA
from creditcue.sources.tables import create_report_df

# Licence names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL 3.0"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL 2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL 3.0"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL 3.0"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
}
_STATEMENTS = ("Licensed under {}.", "This work is released under the terms of {}.")

# Standard notices or grant clauses for selected licences.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version. This program is distributed in the hope that"
    " it will be useful, but without any warranty; without even the implied warranty of"
    " merchantability or fitness for a particular purpose."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": _BSD_CLAUSES
    + (
        " Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission."
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "Copyright. All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_license_templates(spark: SparkSession) -> DataFrame:
    """Build a template DataFrame of standard notices, one-line statements and SPDX tags."""
    records = list(NOTICES.items())
    for spdx_id, names in LICENSE_NAMES.items():
        records.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        records += [
            (spdx_id, statement.format(name))
            for name in names
            for statement in _STATEMENTS
        ]
    return create_report_df(spark, records, TEMPLATE_SCHEMA)
