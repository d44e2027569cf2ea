from __future__ import annotations

from edgepoint.llm.lines import drop_repeated_lines

SPACE = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(rows, min_chars=10):
    holders = {}
    for doc, text in rows:
        if doc is not None:
            for line in (text or "").split("\n"):
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < min_chars or len(holders[key(x)]) < 2 or doc == min(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == expected(rows)
    return got


def test_rows_without_id_and_repeated_ids(spark):
    rows = [(None, "a line of some length"), (1, "a line of some length"), (1, "a line of some length"), (2, "A LINE of some length\nß" + "x" * 8), (3, "ß" + "x" * 8)]
    check(spark.createDataFrame(rows, "doc_id bigint, text string"))
