from tests.llm.support import read_sample_rows
from tests.support import sample_dir
from tickloom.llm.__main__ import QUERIES, main
from tickloom.sources.outputs import resolve_current_path


def test_cli_shows_query_result_and_writes_all_rows(spark, tmp_path, capsys):
    main(["url_verdicts", "--data", sample_dir("sf0.001"), "--output", str(tmp_path)])
    saved = spark.read.parquet(resolve_current_path(spark, str(tmp_path)))
    assert (
        saved.count() == len(read_sample_rows("pages"))
        and "|verdict|" in capsys.readouterr().out
    )
    assert len(QUERIES) == 10
