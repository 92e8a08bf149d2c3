import pytest

from frames import rows
from textlattice.operators.graph import click_distances
from textlattice.operators.snapshots import changed_documents
from textlattice.plans import jobs
from textlattice.sources.tables import read_table

RECORDS = "doc_id long, contents string"


def test_reload_plan(spark, scratch):
    old = [(1, "a"), (1, "b"), (2, "x"), (3, None), (4, "same"), (4, "same"), (5, "gone"), (6, "A"), (8, None)]
    new = [(1, "b"), (1, "a"), (1, "a"), (2, "x"), (2, "y"), (3, ""), (4, "same"), (6, "a"), (7, "new"), (7, "new"), (8, None)]
    old, new = (spark.createDataFrame(r, RECORDS) for r in (old, new))
    changes = {2: "changed", 3: "changed", 5: "removed", 6: "changed", 7: "added"}
    assert dict(rows(jobs.reload_plan(old, new, f"{scratch}/plan"))) == changes
    assert rows(spark.read.parquet(f"{scratch}/plan/load")) == [(2, "x"), (2, "y"), (3, ""), (6, "a"), (7, "new")]
    assert rows(spark.read.parquet(f"{scratch}/plan/drop")) == [(5,)]
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert dict(rows(changed_documents(new, old))) == {i: swapped[c] for i, c in changes.items()}


def write_dump(folder, table, data):
    with open(f"{folder}/{table}.txt", "wb") as f:
        f.write(data)


def test_text_dumps(spark, scratch):
    # Lines made up to be malformed in every way the loader tells apart.
    write_dump(scratch, "articles", "1\tone\ttwo\r\n+2\t\r-3\tx\n\n4\nfive\ttext\n٣\tthree\n 6\ttext\n7 \tt\n"
               "9223372036854775808\tt\n9223372036854775807\t\"q\"\n".encode())
    write_dump(scratch, "page_titles", b"A title\t1\nNo id\t\nNo tab\n\t2\nBad\tx\nTwo\t1\t2\n")
    write_dump(scratch, "cite_links", b"1\t2\n1\t\n\t2\n3\n3\tx\nx\t3\n1\t2\n")
    got = jobs.load_text_dumps(spark, scratch, f"{scratch}/out")
    read = lambda t: rows(read_table(spark, f"{scratch}/out/tables", t))
    articles = [(-3, "x"), (1, "one\ttwo"), (2, ""), (4, ""), (9223372036854775807, '"q"')]
    assert read("articles") == articles
    assert read("page_titles") == [("", 2), ("A title", 1), ("No id", None), ("No tab", None)]
    assert read("cite_links") == [(1, 2), (1, 2), (1, None), (3, None)]
    assert rows(spark.read.parquet(f"{scratch}/out/quarantine")) == sorted([
        ("articles", ""), ("articles", "five\ttext"), ("articles", "٣\tthree"), ("articles", " 6\ttext"),
        ("articles", "7 \tt"), ("articles", "9223372036854775808\tt"), ("page_titles", "Bad\tx"),
        ("page_titles", "Two\t1\t2"), ("cite_links", "\t2"), ("cite_links", "3\tx"), ("cite_links", "x\t3")], key=repr)
    assert got.columns == ["dump", "doc_id", "text", "cited"]
    assert rows(got.where("dump = 'articles'")) == [("articles", i, t, None) for i, t in articles]
    assert got.count() == 13


def test_jobs_give_the_same_result_from_text(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    titles = read_table(spark, folder, "page_titles")
    titles.selectExpr("concat(title, '\t', coalesce(CAST(doc_id AS string), ''))").write.text(f"{scratch}/page_titles.txt")
    read_table(spark, folder, "cite_links").selectExpr("concat(citing, '\t', coalesce(CAST(cited AS string), ''))").write.text(
        f"{scratch}/cite_links.txt")
    write_dump(scratch, "articles", b"")
    jobs.load_text_dumps(spark, scratch, f"{scratch}/out")
    for job in (jobs.join_id_title_job, jobs.top_cited_titles, jobs.in_degree_histogram):
        assert rows(job(spark, f"{scratch}/out/tables")) == rows(job(spark, folder))


def test_distances_along_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(5, 5), (7, 2), (3, None), (0, 1), (100, 0)]
    hub = [(40, i) for i in range(1000, 1500)] + [(i, 41) for i in range(1000, 1500)]
    links = spark.createDataFrame(chain + hub, "citing long, cited long")
    expected = {i: i for i in range(41)} | {i: 41 for i in range(1000, 1500)} | {41: 42}
    assert dict(rows(click_distances(links, 0, edges_per_bucket=100))) == expected
    assert rows(click_distances(links, 77)) == [(77, 0)]
