"""Small invented texts for the corpus tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, name string, bucket int"
WORDS = "red blue green stone river cloud iron paper glass wind salt snow leaf root seed bark moss fern reed clay".split()


def prose(seed, words):
    """Repeatable nonsense of so many words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(words))


def documents(spark, texts, lang="en", source="a"):
    """One row per text, with columns named like those an operator may use inside."""
    return spark.createDataFrame([(i, t, lang, source, "x", 1) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n", "x", "é", "one two", "one two", "-- 12 --", prose(1, 3000), prose(1, 3000) + "!"]
