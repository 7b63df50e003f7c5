"""The code-label parser and lookups, on label text written for the test."""

from __future__ import annotations

from borderlake.operators import labels as L

# Invented label-file lines in the delivered layout (CRLF ends, comments, tabs, padding).
LINES = [
    "/* COUNTRY list; 1 = Foo inside a comment is not an entry\r",
    "   2 = 'Bar' neither */\r",
    "  value admcntyl\r",
    "   101 =  'ALPHA'\r",
    "   102 =  'INVALID: BETA'\r",
    "   103 =  'no country code (103)' ;\r",
    "value $admprtl\r",
    "   'AB '\t=\t'O''CHRE, X  '\r",
    "   'CD'\t=\t'PLACE, SA'\r",
    "   'EF'\t=\t'Collapsed (CD) 06/15'\r",
    "   'GH'\t=\t'Collapsed into EF'\r",
    "   'IJ'\t=\t'TOWN,SA (BPS)'\r",
    "   'KL'\t=\t'FAR, MX'\r",
    ";\r",
    "VALUE admaddrl\r",
    "\t'SA'='State one'\r",
    "\t'99'='All others' ;\r",
]


def _labels(spark):
    lines = spark.createDataFrame(list(enumerate(LINES, start=1)), "line_no bigint, line string")
    return L.parse_code_labels(lines)


def test_parse_entries(spark):
    got = sorted(tuple(r) for r in _labels(spark).collect())
    assert ("admprtl", "AB", "O'CHRE, X") in got
    assert ("admcntyl", "101", "ALPHA") in got
    assert not [r for r in got if r[1] in ("1", "2")]
    assert len(got) == 3 + 6 + 2
    assert {r[0] for r in got} == {"admcntyl", "admprtl", "admaddrl"}


def test_parse_is_order_independent(spark):
    lines = spark.createDataFrame(list(enumerate(LINES, start=1)), "line_no bigint, line string")
    shuffled = lines.repartition(5)
    assert sorted(L.parse_code_labels(shuffled).collect()) == sorted(L.parse_code_labels(lines).collect())


def test_classes(spark):
    got = {(r.code, r.code_class) for r in L.classify_codes(_labels(spark)).collect()}
    assert ("102", "invalid") in got and ("103", "unassigned") in got
    assert ("EF", "collapsed") in got and ("101", "valid") in got


def test_collapsed_chain(spark):
    got = sorted(tuple(r) for r in L.resolve_collapsed_ports(_labels(spark)).collect())
    assert got == [("EF", "CD", "PLACE, SA"), ("GH", "CD", "PLACE, SA")]


def test_port_location(spark):
    got = {r.port_code: (r.place, r.state_code) for r in L.port_location(_labels(spark)).collect()}
    assert got["CD"] == ("PLACE", "SA")
    assert got["KL"] == ("FAR, MX", None)
    assert got["IJ"] == ("TOWN,SA (BPS)", None)


def test_decode_state_falls_back(spark):
    df = spark.createDataFrame([(1.0, "SA"), (2.0, "sa"), (3.0, None), (4.0, "SA ")], "cicid double, i94addr string")
    got = {r.cicid: (r.state_code, r.state_name) for r in L.decode_state(df, _labels(spark)).collect()}
    assert got == {1.0: ("SA", "State one"), 2.0: ("99", "All others"), 3.0: ("99", "All others"),
                   4.0: ("99", "All others")}


def test_decode_port_trims_but_keeps_case(spark):
    df = spark.createDataFrame([(1.0, " CD "), (2.0, "cd"), (3.0, "ZZ")], "cicid double, i94port string")
    got = {r.cicid: r.port_name for r in L.decode_port(df, _labels(spark)).collect()}
    assert got == {1.0: "PLACE, SA", 2.0: None, 3.0: None}
