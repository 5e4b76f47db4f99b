"""Licence notices planted among ordinary paragraphs."""

from __future__ import annotations

import random

import pytest

from salesgrid.llm import licenses
from salesgrid.llm.licenses import document_licenses, find_licenses, learn

NOTICES = {
    "Copyright (c) 2021 A. Person. Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "LICENSED UNDER CC BY-NC 4.0": "CC-BY-NC",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:": "BSD",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License.": "GPL",
}
ORDINARY = ["She got her pilot license last summer.", "The apache helicopter landed near the general.", "", "é è 123 ...",
            "This is released under the moon, for all the public to see.", "Version 2.0 of the software was released."]


def test_notices_among_ordinary_paragraphs(spark):
    rng = random.Random(6)
    words = "the of and to in is under this for by a river hill house walks green sees".split()
    prose = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(3, 30)))
    lines = [[prose() for _ in range(5)] for _ in range(300)]
    want = set()
    for i, (notice, family) in enumerate([*NOTICES.items()] * 2):
        lines[i * 7][i % 5] = notice
        want.add((i * 7, i % 5, family, notice))
    for i, text in enumerate(ORDINARY):
        lines[200 + i][2] = text
    rows = [(i, "\n".join(of), "x") for i, of in enumerate(lines)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    model = learn(docs)
    got = find_licenses(docs, model).collect()
    assert {(r.doc_id, r.paragraph, r.family, r.notice) for r in got} == want and len(got) == len(want)
    assert all(0.3 < r.probability <= 1 and r.overlap >= 0.8 for r in got)
    assert find_licenses(docs.limit(0), model).collect() == []
    assert find_licenses(docs, learn(docs.limit(0))).count() >= len(want)


def test_wrapped_notices(spark):
    """Notices as licence files and source headers wrap them, between made-up lines."""
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights",
        "BSD": "Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:",
        "GPL": " * This program is free software: you can redistribute it and/or modify\n"
               " * it under the terms of the GNU General Public License as published by\n"
               " * the Free Software Foundation, either version 3 of the License, or",
        "Apache": "# you may not use this file except in compliance with the License.\n"
                  "# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0",
    }
    prose = ["The river runs by the old house.", "A green hill rises behind it.", "She walks there in the evening."]
    rows = [(f, "\n".join([*prose, n, *prose, n])) for f, n in notices.items()]
    rows += [(None, "\n".join(prose * 3))] * 50
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = find_licenses(docs, learn(docs.where("doc_id IS NULL"))).collect()
    want = [(f, f, at, n) for f, n in notices.items() for at in (3, 7 + n.count("\n"))]
    assert sorted((r.doc_id, r.family, r.paragraph, r.notice) for r in got) == sorted(want)


def test_notices_in_training_texts(spark):
    """Strong notices without the word licence do not hide weaker ones."""
    strong = ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files, to deal in the Software without restriction", "Redistribution and use in source and binary "
              "forms, with or without modification, are permitted provided that the following conditions are met"]
    weak = ["Released under CC BY 4.0.", "Distributed under GPLv3.", "Released under MPL 2.0."]
    prose = ["The river runs by the old house.", "A green hill rises behind it.", "She walks there in the evening."]
    rows = [(i, f"{prose[i % 3]}\n{notice} {i}") for i, notice in enumerate((strong + weak) * 8)]
    docs = spark.createDataFrame(rows + [(i, "\n".join(prose)) for i in range(100, 200)], "doc_id long, text string")
    assert {r.doc_id for r in find_licenses(docs, learn(docs)).collect()} == set(range(40))


ALIKE = {
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND",
    "This work is licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
    "This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND",
    "Distributed under the Eclipse Public License, Version 2.0.": "EPL",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    "Distributed under the GNU Affero General Public License, version 3.": "AGPL",
    "Released under CC BY 4.0.": "CC-BY",
}


@pytest.mark.parametrize("held_out", [(), ("CC-BY-ND", "CC-BY-NC-SA", "CC-BY-NC-ND", "EPL", "ISC", "AGPL")])
def test_other_licences_never_pass_for_a_known_one(spark, monkeypatch, held_out):
    """Licences named alike are told apart, and those of families never taught are unknown or not found."""
    for family in held_out:
        monkeypatch.delitem(licenses.NAMES, family)
        monkeypatch.delitem(licenses.NOTICES, family, raising=False)
    prose = ["The river runs by the old house.", "A green hill rises behind it. " * 200, "She walks there in the evening."]
    rows = [(family, f"{prose[0]}\n\n{notice}\n\n{prose[2]}") for notice, family in ALIKE.items()]
    docs = spark.createDataFrame(rows + [("none", "\n".join(prose))] * 60, "doc_id string, text string")
    got = [(r.doc_id, r.family) for r in find_licenses(docs, learn(docs)).collect()]
    known = {family: family for family in ALIKE.values() if family not in held_out}
    assert len(got) == len(set(got)) and {d: f for d, f in got if f != "unknown"} == known
    assert ("EPL", "unknown") in got if held_out else len(got) == len(known)


def test_all_documents(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    named = {(i, n) for i, text in texts.items() for n, line in enumerate(text.split("\n")) if "license" in line.lower()}
    got = document_licenses(spark, small_dir).collect()
    assert {(r.doc_id, r.paragraph) for r in got} == named and named
