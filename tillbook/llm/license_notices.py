"""Standard licence names and notice templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A notice template. A match requires all `key_phrases` nearby and none of `unless`."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    unless: tuple[str, ...] = ()


# Licence names that count as a mention anywhere in a text.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation"
)

# Notices recommended by the licence stewards, plus common short forms.
NOTICES = (
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseNotice("mit", "under the MIT License", ("mit license",)),
    LicenseNotice(
        "apache", "under the Apache License, Version 2.0", ("apache license",)
    ),
    LicenseNotice(
        "gpl",
        _GNU_GRANT.format("General Public License"),
        ("gnu general public license",),
    ),
    LicenseNotice(
        "gpl", "under the GNU General Public License", ("gnu general public license",)
    ),
    LicenseNotice(
        "lgpl",
        _GNU_GRANT.format("Lesser General Public License"),
        ("gnu lesser general",),
    ),
    LicenseNotice(
        "agpl",
        _GNU_GRANT.format("Affero General Public License"),
        ("gnu affero general",),
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseNotice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseNotice(
        "cc-by", "Licensed under CC BY", ("cc by",), unless=("by nc", "by sa", "by nd")
    ),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA", ("cc by sa",)),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC", ("cc by nc",)),
    LicenseNotice("cc-by-nd", "Licensed under CC BY-ND", ("cc by nd",)),
    LicenseNotice(
        "cc-by",
        "licensed under a Creative Commons Attribution",
        ("creative commons attribution",),
        unless=(
            "noncommercial",
            "non commercial",
            "sharealike",
            "share alike",
            "noderivatives",
        ),
    ),
    LicenseNotice(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike",
        ("commons attribution sharealike",),
    ),
    LicenseNotice(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial",
        ("commons attribution noncommercial",),
    ),
    LicenseNotice("proprietary", "All rights reserved", ("all rights reserved",)),
)
