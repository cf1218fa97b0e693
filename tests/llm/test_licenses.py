"""Short licence notices, and licences whose notices resemble each other."""

from tablesentry.llm.licenses import NOTICES, license_matches


def test_short_notices_and_sister_licences(spark):
    # Made-up documents around common notices.
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version 3"
    rows = [
        (1, "All rights reserved."), (2, "word " * 50 + "(c) me. ALL RIGHTS\nreserved"), (3, "all rights reserved by " + "word " * 50), (4, "all rights"), (5, "..."), (6, "Mine only"),
        (7, gnu.format("General Public License")), (8, gnu.format("Lesser General Public License")), (9, gnu.format("Affero General Public License")),
    ]
    notices = [*NOTICES, ("own", "mine"), ("none", "?!"), ("none", None)]
    found = license_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(notices, "license string, text string")).collect()
    rights = "All rights reserved"
    assert sorted((r.id, r.license, r.at_word) for r in found if r.id < 7) == [(1, rights, 0), (2, rights, 52), (3, rights, 0), (6, "own", 0)]
    assert sorted((r.id, r.license) for r in found if r.id >= 7) == [(7, "GPL"), (8, "LGPL"), (9, "AGPL")]
