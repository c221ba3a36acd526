"""Text templates for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text that assigns ``label`` to any document matching it.

    A ``min_score`` of 1 requires the exact word sequence. Lower values allow fuzzy matches, but still
    require the ``key_phrase``, which distinguishes the template from similar licenses.
    """

    label: str
    text: str
    min_score: float = 1.0
    key_phrase: str = ""


NOTICE_MIN_SCORE = 0.7


def _build_gpl_notice(version: int) -> LicenseTemplate:
    text = f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version."""
    return LicenseTemplate(
        f"gpl-{version}",
        text,
        NOTICE_MIN_SCORE,
        f"the GNU General, version {version} of the",
    )


# Short phrases commonly used to refer to a license.
MENTION_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening text of each license's published standard notice.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        NOTICE_MIN_SCORE,
        "under the Apache",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
        NOTICE_MIN_SCORE,
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
        NOTICE_MIN_SCORE,
    ),
    _build_gpl_notice(2),
    _build_gpl_notice(3),
)

STANDARD_TEMPLATES = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES)
