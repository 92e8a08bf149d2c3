"""The command-line runner."""

from textlattice.__main__ import _registry, main


def test_registry_lists_jobs():
    names = _registry()
    assert {"word_count_job", "search_docs_job", "streaming_word_count", "citation_pagerank"} <= set(names)


def test_runs_a_job(spark, data_dir, scratch, capsys):
    main(["search_docs_job", f"{data_dir}/sf0.001", "--set", "needle=the", "--set", "n=3",
          "--out", f"{scratch}/out"])
    out = capsys.readouterr().out
    assert "rank" in out and "label" in out
