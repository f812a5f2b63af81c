import random

from ledgerloom.operators import similarity
from ledgerloom.operators.similarity import LARGE_SET_SIZE, find_similar_text_pairs
from tests.support import rows_of

SYLLABLES = [chr(0xAC00 + offset) for offset in range(11_000)]


def _pairs(spark, texts: list[str]) -> list[tuple]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return rows_of(find_similar_text_pairs(df, "text", 0.8), "a.text", "b.text")


def test_dissimilar_long_texts_are_pruned_from_candidate_pairs(spark, monkeypatch):
    # Synthetic labels: random syllables, plus the shortest prefixes that meet the similarity threshold.
    rng = random.Random(3)
    unrelated = ["".join(rng.choices(SYLLABLES[:100], k=1500)) for _ in range(40)]
    sizes = (LARGE_SET_SIZE - 1, LARGE_SET_SIZE, 158, 160, 175, 400, 2000)
    full_texts = ["".join(rng.sample(SYLLABLES, size + 1)) for size in sizes]
    similar_pairs = [
        (text[: size - size // 5 + 1], text) for text, size in zip(full_texts, sizes)
    ]
    candidate_counts = []
    original_rows_of = similarity._rows_of

    def count_candidates(pairs_df, members_df):
        candidate_counts.append(pairs_df.count())
        return original_rows_of(pairs_df, members_df)

    monkeypatch.setattr(similarity, "_rows_of", count_candidates)
    assert _pairs(
        spark, unrelated + [text for pair in similar_pairs for text in pair]
    ) == sorted(similar_pairs)
    assert candidate_counts == [len(similar_pairs)]
