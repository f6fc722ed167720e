"""Default templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice. Braces mark key phrases, which must match word for word."""

    label: str
    text: str


# Keyword mentions, which match regardless of context.
MENTION_TEMPLATES = (
    LicenseTemplate("cc-by", "{cc by}"),
    LicenseTemplate("gpl", "{general public license}"),
    LicenseTemplate("reserved", "{all rights reserved}"),
)

# Standard wording of public licences and their short notices, labelled by lowercase SPDX identifier.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0", "under the {GNU Affero General Public License}, {version 3}"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    LicenseTemplate("apache-2.0", "www.{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the {Boost Software License, Version 1.0}"
    ),
    LicenseTemplate("cc-by-4.0", "{CC BY 4.0}"),
    LicenseTemplate("cc-by-4.0", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-nc-4.0", "{CC BY-NC 4.0}"),
    LicenseTemplate(
        "cc-by-nc-4.0", "{Creative Commons Attribution-NonCommercial 4.0} International"
    ),
    LicenseTemplate("cc-by-nc-nd-4.0", "{CC BY-NC-ND 4.0}"),
    LicenseTemplate("cc-by-nc-sa-4.0", "{CC BY-NC-SA 4.0}"),
    LicenseTemplate("cc-by-nd-4.0", "{CC BY-ND 4.0}"),
    LicenseTemplate("cc-by-sa-4.0", "{CC BY-SA 4.0}"),
    LicenseTemplate(
        "cc-by-sa-4.0", "{Creative Commons Attribution-ShareAlike 4.0} International"
    ),
    LicenseTemplate("cc0-1.0", "{CC0 1.0}"),
    LicenseTemplate("epl-2.0", "under the terms of the {Eclipse Public License 2.0}"),
    LicenseTemplate("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    LicenseTemplate("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    LicenseTemplate("lgpl", "the {GNU Lesser General Public License}"),
    LicenseTemplate("mit", "Released under the {MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

_SPDX_LABELS = (
    "agpl-3.0",
    "apache-2.0",
    "bsd",
    "bsl-1.0",
    "epl-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "lgpl",
    "mit",
    "mpl-2.0",
)
SPDX_TEMPLATES = tuple(
    LicenseTemplate(label, f"{{SPDX-License-Identifier: {label}}}")
    for label in _SPDX_LABELS
)

DEFAULT_TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES + SPDX_TEMPLATES
