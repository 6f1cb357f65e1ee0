import pytest

#: Made-up texts with odd rows: null, empty and blank texts, ties, repeats, a null id and columns named like results.
WORDS = "river stone amber lantern quiet meadow copper signal winter harbor violet thunder marble cedar falcon".split()


def sentence(seed, n):
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 1) + i * i) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


@pytest.fixture(scope="session")
def texts():
    shared = "This line stands in many of the texts here"
    rows = [(i, sentence(i, 40 + i)) for i in range(1, 30)]
    rows += [(100 + i, f"{sentence(50 + i, 30)}\n  {shared.upper() if i % 2 else shared}\t\n{sentence(70 + i, 9)}") for i in range(5)]
    base = sentence(200, 120).split()
    rows += [(200 + i, " ".join(base[:30 * i] + [f"x{i}"] + base[30 * i + 1:])) for i in range(4)]
    rows += [(300, "one two"), (301, "One  TWO\n"), (302, ""), (303, None), (304, " \n \t"), (305, "a"), (306, "élan vital œuvre " * 30)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    odd = [(None, texts[0][1]), texts[0]]
    return spark.createDataFrame(
        [(i, t, "x", 1, None) for i, t in texts + odd], "doc_id long, text string, key string, n_words int, component string").repartition(3).cache()
