"""Statement lines with odd rows, and how often they are taken apart."""

from kgmill.functions.statements import RDF_LANGSTRING, XSD_STRING
from kgmill.sources.statements import QUAD_COLUMNS, accepted_quads, read_quads


def test_odd_lines(spark):
    # Made-up lines: escapes, blank lines, comments, missing text and broken statements.
    lines = [
        r'<http://a/s> <http://a/p> "plain" .', r'<http://a/é> <http://a/p> "tab\there \"x\" \\ \U0001F600 \q"@en <http://a/c\\d> .',
        r'<http://a/s> <http://a/p> "" .', "\t<http://a/s><http://a/p><http://a/o>.", None, "", " \t\r\n", " \r\n# comment", "#", "\r<http://a/s> <http://a/p> <http://a/o> .",
        "\\", " ", "_:b <http://a/p> <http://a/o> .",
    ]
    table = spark.createDataFrame([(i, "f_en.ttl", line) for i, line in enumerate(lines)], "line_id long, file string, line string")
    got = {r.line_id: tuple(r)[2:] for r in read_quads(table).collect()}
    none = (None,) * len(QUAD_COLUMNS)
    assert got == {
        0: ("http://a/s", "http://a/p", "plain", XSD_STRING, None, None, False),
        1: ("http://a/é", "http://a/p", 'tab\there "x" \\ \U0001F600 \\q', RDF_LANGSTRING, "en", "http://a/c\\d", False),
        2: ("http://a/s", "http://a/p", "", XSD_STRING, None, None, False),
        3: ("http://a/s", "http://a/p", "http://a/o", None, None, None, False),
        **{i: (*none, True) for i in (9, 10, 11, 12)},
    }
    # Only texts with a backslash are searched for escapes.
    plan = accepted_quads(table).select("subject", "value")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == plan.count("Contains(") > 0
