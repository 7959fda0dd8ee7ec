from pyspark.sql import functions as F

from strataflow.sources import lines as L

# Made-up landing lines: a quoted country with a comma, padded and bad numbers,
# CRLF endings, an empty line, a wider header and a repeated line.
LINES = [
    ("a.csv", 1, "Country,Citizens\r"),
    ("a.csv", 2, '"Port Aveline, North",74\r'),
    ("a.csv", 3, "Veloria, 11 \r"),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, "Qeltis,n/a"),
    ("a.csv", 6, "Qeltis,n/a"),
    ("b.csv", 1, "Country,Citizens,Year,Month"),
    ("b.csv", 2, "veloria,3000000000,2023,November"),
    ("b.csv", 3, ",,,"),
    ("c.csv", 1, "Citizens,Country"),
    ("c.csv", 2, "5,Zentha"),
]


def _rows(spark):
    return L.lines_with_headers(spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING"))


def test_split_fields_quotes_and_empties(spark):
    df = spark.createDataFrame([('"x, y",2,,"",4',)], "line STRING")
    assert df.select(L.split_fields(F.col("line"))).first()[0] == ["x, y", "2", None, None, "4"]


def test_parse_by_name_binds_headers(spark):
    got = L.parse_by_name(_rows(spark), {"Country": "string", "Citizens": "bigint", "Year": "int"}).orderBy("file_name", "line_no")
    assert [tuple(r) for r in got.collect()] == [
        ("a.csv", 2, "Port Aveline, North", 74, None),
        ("a.csv", 3, "Veloria", 11, None),
        ("a.csv", 5, "Qeltis", None, None),
        ("a.csv", 6, "Qeltis", None, None),
        ("b.csv", 2, "veloria", 3000000000, 2023),
        ("b.csv", 3, None, None, None),
        ("c.csv", 2, "Zentha", 5, None),
    ]


def test_parse_by_position_ignores_header(spark):
    rows = L.data_lines(spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING"))
    got = {(r.file_name, r.line_no): (r.Country, r.Citizens) for r in L.parse_by_position(rows, [("Country", "string"), ("Citizens", "int")]).collect()}
    assert got[("b.csv", 2)] == ("veloria", None)  # too large for INT
    assert got[("c.csv", 2)] == ("5", None)  # positional: the header is ignored
    assert got[("a.csv", 3)] == ("Veloria", 11)


def test_rescued_data(spark):
    rows = _rows(spark).select("file_name", "line_no", L.rescued({"Country": "string", "Citizens": "bigint"}).alias("r"))
    got = {(r.file_name, r.line_no): r.r for r in rows.collect()}
    assert got[("a.csv", 2)] is None
    assert got[("a.csv", 5)] == '{"Citizens":"n/a"}'
    assert got[("b.csv", 2)] == '{"Year":"2023","Month":"November"}'
    assert got[("b.csv", 3)] is None  # empty fields are not rescued


def test_file_lines_numbers_and_headers(spark):
    files = spark.createDataFrame([("f.csv", "h1,h2\r\n1,2\r\n\r\n3,4\r\n")], "file_name STRING, value STRING")
    got = [(r.line_no, r.line, r._header) for r in L.file_lines(files).orderBy("line_no").collect()]
    assert got == [(2, "1,2", "h1,h2"), (4, "3,4", "h1,h2")]
