"""Licence notices as they stand in real files: wrapped, in comments, as titles and as SPDX lines."""

import random
import textwrap

from orchard.llm.licence_texts import STANDARD_TEXTS
from orchard.llm.licences import licence_notices


def test_wrapped_notices_titles_and_spdx_lines(spark):
    pick = random.Random(7)
    line = lambda: " ".join("".join(pick.choices("abcdeo", k=5)) for _ in range(12))
    names = {"MIT": "mit", "Apache-2.0": "apache", "GPL-3.0-or-later": "gpl", "BSD-3-Clause": "bsd", "MPL-2.0": "mpl", "CC-BY-4.0": "cc-by", "CC-BY-NC-4.0": "cc-by-nc"}
    cases = [(f"// SPDX-License-Identifier: {name}\n{line()}", family, 0) for name, family in names.items()]
    cases += [(f"{line()}\n\nMIT License\n\nCopyright (c) 2020 Ann", "mit", 2), ("SPDX-License-Identifier: ISC", None, 0), ("SPDX-License-Identifier: CC0-1.0", None, 0)]
    cases += [(f"{line()}.\nThis work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.\n{line()}", "cc-by-nc", 1)]
    for family in ("mit", "bsd", "gpl", "apache"):
        first = STANDARD_TEXTS[family].strip().splitlines()[0]
        cases += [("/*\n" + textwrap.indent(textwrap.fill(first, width), " * ") + f"\n */\n{line()}", family, None) for width in (50, 72)]
    docs = [(i, "\n".join(line() for _ in range(4))) for i in range(60)] + [(100 + i, text) for i, (text, _, _) in enumerate(cases)]
    got = {r.doc_id: r for r in licence_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, (text, family, at) in enumerate(cases):
        assert got[100 + i].families == ([family] if family else []), text
        assert not family or at is None or got[100 + i].notices[0].paragraph == at, text
    assert not any(got[i].families for i in range(60))
