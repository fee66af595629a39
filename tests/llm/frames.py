"""Small made-up texts for the text operators, odd rows included."""

import random

DOCS = "doc_id long, text string, lang string, source string, kept boolean, component_id long"


def made_up_docs(spark, count=60, seed=1):
    """Texts of few distinct words with copies, near copies, shared passages,
    null and empty texts, a repeated row, and columns that results also have."""
    chance = random.Random(seed)
    names = [a + b for a in "bcdfgklmnprst" for b in ("a", "en", "or", "ix")]

    def words(n):
        return [chance.choice(names) for _ in range(n)]

    passage, texts = words(30), []
    for k in range(count):
        own = words(chance.choice([3, 12, 40, 120]))
        if k % 5 == 1:
            own = [*own, *passage, *words(5)]
        if k % 6 == 2:
            own = texts[k // 2].split() or own
        if k % 6 == 3 and texts[k - 1]:
            own = texts[k - 1].split()
            own[len(own) // 2] = "Changed"
        texts.append(" ".join(own) + chance.choice(["", ".", "\n", "  é\tß"]))
    rows = [(k, text, "en", f"s{k % 3}", k % 2 == 0, k) for k, text in enumerate(texts)]
    rows += [(count, None, None, None, None, None), (count + 1, "", "en", "s1", True, 0), (count + 2, " \n\t ", "en", "s1", True, 0), rows[4]]
    return spark.createDataFrame(rows, DOCS)


def texts_by_id(docs):
    return {row.doc_id: row.text or "" for row in docs.select("doc_id", "text").collect()}
