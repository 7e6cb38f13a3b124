"""Workbook decoding on small packages built here, and on the given files."""

import io
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from conftest import data_dir
from tidyrent import jobs
from tidyrent.streaming.workbooks import file_stream, run_ingest

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(sheets: dict[str, str], shared: list[str] | None = None) -> bytes:
    """A minimal .xlsx package, made up for the test; each sheet is given as
    its <sheetData> XML."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
            for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                                    '<xf numFmtId="22"/></cellXfs></styleSheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        for i, data in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
    return buf.getvalue()


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def test_given_workbooks_round_trip(spark):
    folder = data_dir("sf0.01")
    scan = jobs.sheet_scan(spark, folder)
    ingest = jobs.workbook_ingest(spark, folder)
    rental_rows = ingest.filter("sheet = 'rental'").agg(F.sum("data_rows")).first()[0]
    assert scan.count() == rental_rows
    files = spark.read.parquet(f"{folder}/workbook_files.parquet").count()
    assert ingest.count() == files * 5


def test_stream_ingest_equals_batch_run_across_restarts(spark, scratch_dir):
    from tidyrent.streaming import workbooks as workbook_stream

    folder = data_dir("sf0.1")
    files = spark.read.parquet(f"{folder}/workbook_files.parquet")
    paths = sorted(r.path for r in files.select("path").collect())
    halves = [paths[: len(paths) // 2], paths[len(paths) // 2:]]
    incoming = f"{scratch_dir}/incoming"
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for i, half in enumerate(halves):
        # the second half lands after the first run stopped
        files.filter(F.col("path").isin(half)).repartition(3).write.parquet(f"{incoming}/drop{i}")
        stream = workbook_stream.file_stream(spark, f"{incoming}/drop*")
        workbook_stream.run_ingest(stream, out, ckpt)
    got = {r.table_name: (r.files_seen, r.clean_rows) for r in workbook_stream.ingest_report(spark, out).collect()}
    batch = {r.table_name: r.clean_rows for r in jobs.workbook_etl_run(spark, folder, f"{scratch_dir}/batch").collect()}
    assert got == {name: (len(paths), rows) for name, rows in batch.items()}


def test_pipeline_and_ingest_agree_with_workbook_run(spark, scratch_dir):
    folder = data_dir("sf0.01")
    run = {r.table_name: r for r in jobs.workbook_etl_run(spark, folder, f"{scratch_dir}/run").collect()}
    pipe = {r.table_name: r for r in jobs.end_to_end_pipeline(spark, folder, f"{scratch_dir}/pipe").collect()}
    for name, r in run.items():
        assert (pipe[name].raw_rows, pipe[name].clean_rows) == (r.raw_rows, r.clean_rows)
        assert pipe[name].target_rows >= pipe[name].rows_written
    report = {r.sheet: r for r in jobs.multi_sheet_ingest(spark, folder).collect()}
    per_file = jobs.workbook_ingest(spark, folder).groupBy("sheet").agg(
        F.count_if("present").alias("with"), F.count_if(~F.col("present")).alias("without"),
        F.coalesce(F.sum("data_rows"), F.lit(0)).alias("rows")).collect()
    for r in per_file:
        got = report[r.sheet]
        assert (got.files_with_sheet, got.files_without_sheet, got.data_rows) == (r["with"], r["without"], r["rows"])
        assert run[r.sheet].files_without_sheet == r["without"]


def damaged_workbook() -> bytes:
    """Made up for the test: one sheet is cut short, one part is lost, one
    sheet is whole and holds an ISO date."""
    head = '<row r="1">' + inline("A1", "rental_id") + "</row>"
    whole = make_workbook({
        "rental": head + '<row r="2"><c r="A2" t="d"><v>2023-05-04T10:11:12</v></c></row>', "store": head, "film": head})
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as src, zipfile.ZipFile(out, "w") as dst:
        for name in src.namelist():
            data = src.read(name)
            if name.endswith("s2.xml"):
                data = data[: len(data) // 2]
            if not name.endswith("s3.xml"):
                dst.writestr(name, data)
    return out.getvalue()


def test_folder_of_workbooks(spark, scratch_dir):
    with open(f"{scratch_dir}/a.xlsx", "wb") as f:
        f.write(damaged_workbook())
    report = {r.sheet: r.data_rows for r in jobs.workbook_ingest(spark, scratch_dir).collect()}
    assert report == {"rental": 1, "store": None, "film": None, "customer": None, "inventory": None}


def test_path_listed_twice_is_read_once(spark, scratch_dir):
    listing = spark.createDataFrame([("a.xlsx", damaged_workbook())], "path string, content binary")
    for _ in range(2):
        listing.write.mode("append").parquet(f"{scratch_dir}/in")
        run_ingest(file_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/state")
    assert spark.read.parquet(f"{scratch_dir}/out/files").count() == 5
