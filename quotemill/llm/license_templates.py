"""Templates for matching the names and notices of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text template. Braces mark key phrases, which must match word for word.

    `slack` is the number of words a match may extend past either end of the template, to allow for
    insertions. `confidence` is the score of a match that contains every template word.
    """

    label: str
    wording: str
    slack: int = 8
    confidence: float = 1.0


def _make_name_template(label: str, phrase: str) -> Template:
    return Template(label, f"{{{phrase}}}", slack=0, confidence=0.5)


# Bare mentions of a licence family, which are weaker evidence than a full notice.
FAMILY_NAMES = (
    _make_name_template("gpl", "GNU General Public License"),
    _make_name_template("apache", "Apache License"),
    _make_name_template("cc-by", "CC BY"),
    _make_name_template("mit", "MIT License"),
)

# The standard notices and opening sentences of public licences, labelled by SPDX identifier.
NOTICES = (
    Template("agpl-3.0", "under the terms of the {GNU Affero General Public License}"),
    Template("all-rights-reserved", "Copyright. {All rights reserved}"),
    Template(
        "apache-2.0",
        'Licensed under the {Apache License, Version 2.0} (the "License"); '
        "you may not use this file except in compliance with the License",
    ),
    Template("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template("cc-by-4.0", "licensed under {CC BY 4.0}"),
    Template(
        "cc-by-4.0", "licensed under a {Creative Commons Attribution 4.0} International"
    ),
    Template("cc-by-nc", "licensed under {CC BY-NC}"),
    Template(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc-by-nd", "licensed under {CC BY-ND}"),
    Template("cc-by-sa", "licensed under {CC BY-SA}"),
    Template("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    Template("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the "
        "Free Software Foundation; either {version 2} of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the "
        "Free Software Foundation, either {version 3} of the License",
    ),
    Template("gpl-3.0", "licensed under the {GNU General Public License, version 3}"),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template("mit", "released {under the MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy "
        "of this software and associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template(
        "unlicense", "{free and unencumbered software} released into the public domain"
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
