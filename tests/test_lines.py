"""Export-line operators against plain-Python versions of the same rules.

Each test runs on lines the test builds (made up for the test, with odd cases) and on
the whole ``meter_lines`` table of the odd and sf0.01 folders.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from wattline.operators.lines import cap_records, clean_lines, tokenize_lines
from wattline.operators.quality import malformed_lines
from wattline.operators.readings import parse_readings, reading_totals
from wattline.schema import LINES_SCHEMA

HOURS = ",".join(str(i * 10) for i in range(24))
REACTIVE = ",".join("0" for _ in range(24))

# Made-up export lines covering the faults the parser must survive.
MADE_UP = [
    "\ufeffcups,periodo,tarifa,provincia,municipio," + ",".join(f"h{i}" for i in range(1, 25)) + ",x,"
    + ",".join(f"r{i}" for i in range(1, 25)) + ",y",
    f"10000,202401,T1,P1,M1,{HOURS},,{REACTIVE},",
    f"  10001 , 202402 ,t2,\tP2,M3\r,{HOURS},0,{REACTIVE},0",
    f"10002,202413,T3,P3,M1,{HOURS},,{REACTIVE},",
    f"10003,2024,T1,P1,M1,{HOURS},,{REACTIVE},",
    f"10004,2024-05,T1,P1,M1,{HOURS},,{REACTIVE},",
    "10005,202401,T1,P1,M1," + ",".join(["NaN", "nan", "inf", "-Infinity", "1e3", "+1.5E-2", ".5", "5.", " 7 ", "\t8\r",
                                          "abc", "", "1_000", "\uff11\uff12", "1 2", "--1", "e3", ".", "0", "-3", "1000000",
                                          "12.5.1", "2", "3"]) + f",,{REACTIVE},",
    "10006,202401,T1,P1,M1,1,2,3",
    "10007",
    "",
    " \t\u00a0\u3000\r",
    "\u3000\u00a010008,202401,T1,P1,M1," + HOURS + ",," + REACTIVE + ",\u0085\x1c",
    '10009,202401,"T1,x",P1,M1,' + HOURS + ",," + REACTIVE + ",",
    "10010,202401,T1,P1,M1," + HOURS + ",," + REACTIVE + ",,extra,extra",
    ",,,,," + ",".join("" for _ in range(24)) + ",," + ",".join("" for _ in range(24)) + ",",
    "\u200b10011,202401,T1,P1,M1," + HOURS + ",," + REACTIVE + ",",
    "1" + ",9" * 3200,
]


def made_up_lines(spark):
    rows = [(i, v) for i, v in enumerate(MADE_UP)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def raw_lines(spark, data_root, source):
    if source == "made_up":
        return made_up_lines(spark), list(enumerate(MADE_UP))
    path = f"{data_root}/{source}/meter_lines.parquet"
    rows = brute.table_rows(path)
    return spark.read.schema(LINES_SCHEMA).parquet(path), [(r["line_no"], r["value"]) for r in rows]


SOURCES = ["made_up", "odd", "sf0.01"]


def cleaned(pairs):
    return {n: brute.clean(v) for n, v in pairs if brute.clean(v)}


@pytest.mark.parametrize("source", SOURCES)
def test_clean_lines(spark, data_root, source):
    lines, pairs = raw_lines(spark, data_root, source)
    got = {r.line_no: r.value for r in clean_lines(lines).collect()}
    assert got == cleaned(pairs)


@pytest.mark.parametrize("source", SOURCES)
def test_tokenize_lines(spark, data_root, source):
    lines, pairs = raw_lines(spark, data_root, source)
    result = tokenize_lines(clean_lines(lines))
    assert result.columns == ["line_no", "tokens", "fields"]
    got = {r.line_no: (list(r.tokens), r.fields) for r in result.collect()}
    expected = {n: (brute.tokens(v), len(brute.tokens(v))) for n, v in cleaned(pairs).items()}
    assert got == expected


@pytest.mark.parametrize("source", SOURCES)
def test_parse_readings(spark, data_root, source):
    lines, pairs = raw_lines(spark, data_root, source)
    result = parse_readings(clean_lines(lines))
    assert len(result.columns) == 54 and result.columns[:3] == ["line_no", "cups", "periodo"]
    got = {r.line_no: r.asDict() for r in result.collect()}
    expected = cleaned(pairs)
    assert got.keys() == expected.keys()
    for n, value in expected.items():
        want = brute.parse(value)
        for column, v in want.items():
            assert brute.same_value(got[n][column], v), (n, column, got[n][column], v)


@pytest.mark.parametrize("source", SOURCES)
def test_reading_totals(spark, data_root, source):
    lines, pairs = raw_lines(spark, data_root, source)
    result = reading_totals(clean_lines(lines))
    assert result.columns == ["line_no", "consumo_activo_total_wh", "consumo_reactivo_total_varh", "anyo", "mes"]
    got = {r.line_no: r.asDict() for r in result.collect()}
    for n, value in cleaned(pairs).items():
        parsed = brute.parse(value)
        if any(v is ... for v in parsed.values()):
            continue
        for column, v in brute.totals(parsed).items():
            assert brute.same_value(got[n][column], v), (n, column, got[n][column], v)


@pytest.mark.parametrize("source", SOURCES)
def test_malformed_lines(spark, data_root, source):
    lines, pairs = raw_lines(spark, data_root, source)
    result = malformed_lines(clean_lines(lines))
    assert result.columns == ["line_no", "fields", "bad_measures", "reason"]
    got = {r.line_no: (r.fields, r.bad_measures, r.reason) for r in result.collect()}
    expected = {}
    for n, value in cleaned(pairs).items():
        if any(v is ... for v in brute.parse(value).values()):
            got.pop(n, None)
            continue
        f = brute.fault(value)
        if f is not None:
            expected[n] = f
    assert got == expected


def test_made_up_faults_are_all_found(spark):
    found = {r.line_no: r.reason for r in malformed_lines(clean_lines(made_up_lines(spark))).collect()}
    assert found[0] == "bad_measure"  # the header line: names are not numbers
    assert found[3] == "bad_periodo" and found[4] == "bad_periodo" and found[5] == "bad_periodo"
    assert found[7] == "field_count" and found[8] == "field_count"
    assert 1 not in found and 2 not in found


@pytest.mark.parametrize("n", [1, 5, 10_000_000])
def test_cap_records_keeps_first_cleaned_lines(spark, data_root, n):
    lines, pairs = raw_lines(spark, data_root, "odd")
    expected = sorted(cleaned(pairs).items())[:n]
    got = [(r.line_no, r.value) for r in cap_records(lines, n).collect()]
    assert got == expected


@pytest.mark.parametrize("n", [1, 3, 4, 7, 50])
def test_cap_records_with_sparse_positions(spark, n):
    # Made-up lines: positions far from 0 with gaps, and blank lines among the first ones.
    rows = [(10**9 + 7 * i, " " if i % 3 == 0 else f"line {i}") for i in range(40)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    expected = sorted((p, v.strip()) for p, v in rows if v.strip())[:n]
    assert [(r.line_no, r.value) for r in cap_records(lines, n).collect()] == expected


def compare_parse(result, values: dict):
    got = {r.line_no: r.asDict() for r in result.collect()}
    assert got.keys() == values.keys()
    for n, value in values.items():
        for column, v in brute.parse(value).items():
            assert brute.same_value(got[n][column], v), (n, column, got[n][column], v)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_does_not_depend_on_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = clean_lines(made_up_lines(spark))
        compare_parse(parse_readings(lines), cleaned(list(enumerate(MADE_UP))))
        assert reading_totals(lines).count() == len(cleaned(list(enumerate(MADE_UP))))
        assert malformed_lines(lines).count() > 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


# Random export lines for the property test: numerals, special words, padding and junk.
_JUNK = "abceNn .-+\t\x01 0123456789"
_TOKEN = st.one_of(
    st.integers(-(10**7), 10**7).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.sampled_from(["", "NaN", "nan", "inf", "-Infinity", " 7 ", "\t8\r", "1.e5", "+.5", "1e400", "T1", "P1"]),
    st.text(alphabet=_JUNK, max_size=6),
)
_LINE = st.lists(_TOKEN, max_size=60).map(",".join)


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(_LINE, min_size=1, max_size=80))
def test_parse_property(spark, values):
    lines = spark.createDataFrame(list(enumerate(values)), LINES_SCHEMA)
    expected = cleaned(list(enumerate(values)))
    result = parse_readings(clean_lines(lines))
    got = {r.line_no: r.asDict() for r in result.collect()}
    assert got.keys() == expected.keys()
    for n, value in expected.items():
        for column, v in brute.parse(value).items():
            assert brute.same_value(got[n][column], v), (value, column, got[n][column], v)
    faults = {r.line_no: (r.fields, r.bad_measures, r.reason) for r in malformed_lines(clean_lines(lines)).collect()}
    for n, value in expected.items():
        if not any(v is ... for v in brute.parse(value).values()):
            assert faults.get(n) == brute.fault(value), value
