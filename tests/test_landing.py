from vintner.operators import landing
from vintner.schema import EXPORT_HEADER

HEADER = ";".join(f'"{c}"' for c in EXPORT_HEADER)
REORDERED = ";".join(f'"{c}"' for c in reversed(EXPORT_HEADER))
ROW = ";".join(str(i + 1) for i in range(12))


def _lines(spark):
    # Made-up landed export files for the test: a BOM and CR endings, a blank line, bad widths, a reordered header.
    rows = [
        ("f1", 1, "\ufeff" + HEADER + "\r"), ("f1", 2, ROW + "\r"), ("f1", 3, "\r"), ("f1", 4, "1;2;3"),
        ("f1", 5, ROW + ";9"), ("f1", 6, ROW.replace("3", "", 1)),
        ("f2", 1, REORDERED), ("f2", 2, ROW),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_quarantine_lists_wrong_widths_only(spark):
    out = {(r.line_no, r.n_fields, r.reason) for r in landing.csv_quarantine(_lines(spark)).collect()}
    assert out == {(4, 3, "too_few_fields"), (5, 13, "too_many_fields")}


def test_header_check(spark):
    got = {r.file_name: r for r in landing.csv_header_check(_lines(spark)).collect()}
    f1, f2 = got["f1"], got["f2"]
    assert (f1.header_ok, f1.reordered, f1.n_lines, f1.n_blank, f1.n_bad_width, f1.n_rows) == (True, False, 6, 1, 2, 2)
    assert (f2.header_ok, f2.reordered, f2.n_rows) == (True, True, 1)


def test_rows_map_cells_by_header_name(spark):
    rows = {(r.file_name, r.line_no): r for r in landing.feature_rows(_lines(spark)).collect()}
    assert set(rows) == {("f1", 2), ("f1", 6), ("f2", 2)}
    assert rows[("f1", 2)].fixed_acidity == "1" and rows[("f1", 2)].quality == "12"
    assert rows[("f2", 2)].fixed_acidity == "12" and rows[("f2", 2)].quality == "1"
    assert rows[("f1", 2)].total_acidity == 3.0
    assert rows[("f1", 6)].citric_acid is None


def test_feature_rows_match_a_plain_python_parse(spark, data_root):
    import re
    from collections import defaultdict

    import pandas as pd

    path = f"{data_root}/sf0.01/lab_csv_lines.parquet"
    pdf = pd.read_parquet(path)
    files = defaultdict(dict)
    for f, n, line in zip(pdf.file_name, pdf.line_no, pdf.line):
        files[f][int(n)] = line

    def clean(s):
        return re.sub("\r$", "", re.sub("^\ufeff", "", s))

    def number(s):
        t = None if s is None else s.strip(" \t\n\r\f\v")
        ok = t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
        return float(t) if ok else None

    want = {}
    for f, lines in files.items():
        if 1 not in lines:
            continue
        names = clean(lines[1]).replace('"', "").split(";")
        for n, line in lines.items():
            text = clean(line)
            if n == 1 or text == "" or len(text.split(";")) != len(names):
                continue
            cells = dict(zip(names, text.split(";")))
            row = {c: (cells.get(c) or None) for c in EXPORT_HEADER}
            a, b = number(row["fixed acidity"]), number(row["volatile acidity"])
            want[(f, n)] = (tuple(row[c] for c in EXPORT_HEADER), None if a is None or b is None else a + b)

    got = {}
    for r in landing.feature_rows(spark.read.parquet(path)).collect():
        d = r.asDict()
        got[(d["file_name"], d["line_no"])] = (
            tuple(d[c.replace(" ", "_")] for c in EXPORT_HEADER), d["total_acidity"]
        )
    assert got.keys() == want.keys()
    for k, (cells, total) in want.items():
        assert got[k][0] == cells, k
        assert (got[k][1] is None) == (total is None), k
        if total is not None:
            assert abs(got[k][1] - total) < 1e-12, k


def test_feature_job_reruns_leave_the_same_table(spark, tmp_dir):
    from vintner.plans.jobs import feature_job

    places = (f"{tmp_dir}/features", f"{tmp_dir}/quarantine")
    first = sorted(map(repr, feature_job(_lines(spark), *places).collect()))
    assert len(first) == 3 and sorted(map(repr, feature_job(_lines(spark), *places).collect())) == first
    assert spark.read.parquet(places[1]).count() == 2
