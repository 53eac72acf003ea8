import pytest

from clickscope.llm import common

WORDS = [f"w{i}" for i in range(400)]


def sentence(start: int, n: int) -> str:
    """``n`` different made-up words."""
    return " ".join(WORDS[(start + 7 * i) % 400] for i in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with odd rows: nulls, blanks, repeats, a very long text and near copies."""
    long = " ".join(sentence(i, 50) for i in range(400))
    base = sentence(3, 120)
    shared = "This line stands in many documents."
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (4, base), (5, base), (6, base + " end"), (7, long), (7, long), (8, "é" * 700),
            (9, "a b c"), (10, "a b c"), (11, sentence(90, 80) + "<|endoftext|>x"), (None, "no id " + sentence(40, 60))]
    return rows + [(100 + i, f"{shared}\n{sentence(i * 11, 30)}.\n  {shared.upper()} ") for i in range(12)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a source and with columns named like the operators' own."""
    common.let_workers_import(spark)
    rows = [(i, t, None if k % 5 == 0 else f"s{k % 3}", "x", k, True) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, document string, position int, kept boolean").repartition(3)
