import random
import re

from featherlens.llm.line_dedup import drop_repeated_lines


def plain(rows, least=8):
    """Every run of lines with enough words is looked up among all earlier runs."""
    seen, out = {}, {}
    for i, text in rows:
        lines = text.split("\n")
        words = [len(re.findall(r"[^\W_]+", line)) for line in lines]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(words[a:b]) >= least:
                    if seen.setdefault(tuple(lines[a:b]), (i, a)) < (i, a):
                        gone.update(range(a, b))
        out[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_equals_a_lookup_of_all_runs(spark):
    random.seed(2)
    lines = [" ".join(random.choices("abcdefgh", k=random.choice([0, 1, 2, 3, 5, 9]))) for _ in range(30)]
    rows = [(i, "\n".join(random.choice(lines) for _ in range(random.randint(1, 12)))) for i in range(60)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == plain(rows)


def test_odd_rows(odd_docs, no_docs):
    got = drop_repeated_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_removed_lines"]
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == odd_docs.count()
    assert rows[2].text is None and rows[3].text == "" and rows[5].text == "" and rows[5].n_removed_lines == 1
    assert rows[1].n_removed_lines == 0 and rows[8].text == "12 apples\n12 apples"
    assert drop_repeated_lines(no_docs).count() == 0


def test_many_blank_lines(spark):
    """Made-up texts with 200,000 blank lines each; the work grows with their number, not with its square."""
    lines = "\n" * 200_000
    docs = spark.createDataFrame([(1, f"first words{lines}a line of at least eight words stands here alone"),
                                  (2, f"other words{lines}a line of at least eight words stands here alone\nend")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got[1].endswith("alone") and got[2].startswith("other words") and got[2].endswith("end") and "alone" not in got[2]


def test_a_repeated_line_without_spaces(spark):
    line = "今天天气很好我们去公园散步吧"
    docs = spark.createDataFrame([(1, f"甲\n{line}"), (2, f"乙丙\n{line}\n丁")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: f"甲\n{line}", 2: "乙丙\n丁"}
