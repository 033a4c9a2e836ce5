"""Notice templates for common licenses, as ``(label, text)`` pairs.

The longer templates are the standard notices recommended by the licenses. Where related licenses
differ by a single word, their templates are kept short so that a match requires that word.
"""

TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "BSD 2-Clause License"),
    ("bsd", "BSD 3-Clause License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("mpl", "the Mozilla Public License"),
    ("reserved", "All rights reserved"),
    ("reserved", "Alle Rechte vorbehalten"),
    ("reserved", "Todos los derechos reservados"),
    ("reserved", "Tous droits réservés"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
