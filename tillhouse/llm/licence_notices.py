"""Templates for the licence names and standard notices that documents are scanned for."""

from tillhouse.llm.licences import Template

# Names of the most common licence families. Any mention counts as a match.
NAMES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# The standard notice that each licence asks users to attach to a work, plus the names of specific variants.
NOTICES = (
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl",
        "This program is [free software]: you can [redistribute it] and/or modify it under the terms of the "
        "[GNU GPL] as published by the Free Software Foundation",
    ),
    Template("lgpl", "the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "the terms of the [GNU Affero General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    Template("mpl", "subject to the terms of the [Mozilla Public License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "licensed under a [Creative Commons Attribution] 4.0 License"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)
