import contextlib
import io

from vintner.__main__ import main, runnable


def test_lists_reports_and_jobs_of_a_folder():
    names = runnable()
    assert {"best_child_run", "registry_summary", "release_cycle", "training_job"} <= set(names)
    assert "latest_search_name" not in names  # returns a name, not a table


def test_runs_a_report_and_writes_it(spark, data_root, tmp_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["registry_summary", f"{data_root}/sf0.001", "--show", "5"])
    assert "serving_version" in out.getvalue()
    main(["latest_version_by_stage", f"{data_root}/sf0.001", "--out", f"{tmp_dir}/stages"])
    assert spark.read.parquet(f"{tmp_dir}/stages").count() > 0
