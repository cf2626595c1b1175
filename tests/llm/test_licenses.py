from __future__ import annotations

import random
import re

from clickstar.llm.licenses import NOTICES, scan_licenses


def places(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold)
    found = [(i, t.label) for t in NOTICES for p in t.phrases for i in range(len(words))
             if words[i:i + len(p.split())] == p.split()]
    return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
            ",".join(sorted({label for _, label in found})))


def test_places_equal_a_plain_search(documents):
    rng = random.Random(5)
    words = ["MIT", "license", "License,", "cc", "BY", "by-", "gnu", "general", "public", "apache", "é", "x"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "GNU General Public License"), (1003, "by " * 30_000 + "cc by")]
    got = {r[0]: tuple(r)[1:6] for r in scan_licenses(documents(rows)).collect()}
    assert got == {i: places(text) for i, text in rows}


def test_labels_need_all_key_phrases(documents):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, "the Apache License"), (3, "CC BY-NC 4.0"),
            (4, "version 3"), (5, None)]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(rows)).collect()}
    assert got == {1: ("apache,apache-2.0", 1.0), 2: ("apache", 1.0), 3: ("cc-by,cc-by-nc", 1.0),
                   4: ("", 0.5), 5: ("", 0.0)}
    assert scan_licenses(documents([])).count() == 0


def test_a_version_counts_for_its_own_licence_only(documents):
    gpl, apache = "GNU General Public License", "Apache License"
    fsf = "as published by the Free Software Foundation; either"
    cases = [
        (f"{gpl} version 3 and, elsewhere, the {apache}, Version 2.0", {"gpl-3.0", "apache-2.0"}),
        (f"{apache}, Version 2.0, and version 3 of the {gpl}", {"gpl-3.0", "apache-2.0"}),
        (f"{apache}, Version 2.0 and the {gpl}, version 3", {"gpl-3.0", "apache-2.0"}),
        (f"the {gpl} " + "x " * 100 + f"{apache}, version 2.0", {"apache-2.0"}),
        (f"the {gpl} {fsf} version 2 of the License, or (at your option) version 3", {"gpl-2.0", "gpl-3.0"}),
        (f"version 2 or (at your option) any later version of the {gpl}", {"gpl-2.0"}),
        (f"version 2.0 of the {apache}", {"apache-2.0"}), (f"of {gpl}, version 2.0", {"gpl-2.0"}),
        (f"{gpl} " + "x " * 100 + "version 2", set())]
    got = {r.doc_id: r.labels for r in scan_licenses(documents(enumerate(text for text, _ in cases))).collect()}
    versions = [{x for x in got[i].split(",") if x.endswith(".0")} for i in range(len(cases))]
    assert versions == [wanted for _, wanted in cases]
