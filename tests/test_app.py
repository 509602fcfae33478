from helpers import data_dir

from jobtide.schemas import CURATED_JOBS_SCHEMA, CURATED_SEARCHES_SCHEMA
from jobtide.session import run_folder
from jobtide.sources.tables import read_curated
from jobtide.streaming import app


def test_app_loads_both_topics_and_resumes(spark):
    folder = data_dir("sf0.01")
    lake = run_folder(spark, "app")
    argv = [
        "--lake", lake,
        "--jobs-topic", f"{folder}/job_messages.parquet",
        "--searches-topic", f"{folder}/search_messages.parquet",
        "--history", folder,
        "--available-now",
    ]
    app.main(argv, spark)
    jobs = read_curated(spark, f"{lake}/jobs", CURATED_JOBS_SCHEMA).count()
    searches = read_curated(spark, f"{lake}/job_searches", CURATED_SEARCHES_SCHEMA).count()
    assert (jobs, searches) == (1377, 30)
    # Started again from the same checkpoints, nothing new arrives and nothing is added.
    app.main(argv, spark)
    assert read_curated(spark, f"{lake}/jobs", CURATED_JOBS_SCHEMA).count() == jobs
