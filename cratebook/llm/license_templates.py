"""Default templates for license detection.

``<<beginOptional>>...<<endOptional>>`` marks optional text, and ``<<var;name=holder;words=1-12>>`` is a
wildcard matching 1 to 12 words. Matching ignores case, punctuation and whitespace.
"""

# Mentions of a license by name.
MENTIONS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# The notices and opening clauses of public licenses, labelled with their lower-case SPDX ids where they have one.
NOTICES = (
    (
        "all-rights-reserved",
        "<<beginOptional>>Copyright <<var;name=holder;words=1-12>><<endOptional>> All rights reserved.",
    ),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this
        <<var;name=work;words=1-3>> except in compliance with the License.<<endOptional>>""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<var;name=bullet;words=0-1>> Redistributions of source code must
        retain the <<beginOptional>>above<<endOptional>> copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    ("cc-by-4.0", "Licensed under <<beginOptional>>the<<endOptional>> CC BY 4.0"),
    ("cc-by-nc-4.0", "Licensed under <<beginOptional>>the<<endOptional>> CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under <<beginOptional>>the<<endOptional>> CC BY-SA 4.0"),
    (
        "gpl-2.0",
        """under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License <<beginOptional>>as
        published by the Free Software Foundation; <<beginOptional>>either<<endOptional>><<endOptional>> version 2""",
    ),
    (
        "gpl-3.0",
        """under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License <<beginOptional>>as
        published by the Free Software Foundation, <<beginOptional>>either<<endOptional>><<endOptional>> version 3""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        <<var;name=work;words=1-3>> for any purpose with or without fee is hereby granted""",
    ),
    (
        "mit-grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        <<var;name=work;words=1-12>>, to deal in the <<var;name=work;words=1-2>> without restriction""",
    ),
    (
        "mpl-2.0",
        """This <<var;name=work;words=1-3>> is subject to the terms of the Mozilla Public License,
        <<var;name=version;words=0-1>> 2.0.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered <<var;name=work;words=1-3>> released into the public domain.",
    ),
)

TEMPLATES = MENTIONS + NOTICES
