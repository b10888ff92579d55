"""The order of a mix against a plain slot-by-slot version, on rows made up here."""

from __future__ import annotations

from fractions import Fraction

from calllists.llm import mixing


def _plain(weights: list[int], blocks: list[int]) -> list[tuple[int, int]]:
    placed, found, slot = [0] * len(weights), [], 0
    while sum(placed) < sum(blocks):
        shares = [Fraction(w, sum(weights)) for w in weights]
        released = [k for k, n in enumerate(placed) if n < blocks[k] and n // shares[k] <= slot]
        if released:
            first = min(released, key=lambda k: (-(-(placed[k] + 1) // shares[k]), k))
            placed[first] += 1
            found.append((slot, first))
        slot += 1
    return found


def test_schedule_equals_the_plain_one_from_any_slot():
    weights, blocks = [5, 3, 1, 7], [40, 60, 9, 30]
    want = _plain(weights, blocks)
    assert list(mixing.schedule(weights, blocks, [0] * 4)) == want
    for at in (1, 17, 64, 120):
        placed = [sum(k == s for _, s in want[:at]) for k in range(4)]
        assert list(mixing.schedule(weights, blocks, placed, want[at - 1][0] + 1)) == want[at:]


def test_mix_is_the_same_however_it_is_cut_into_stretches(spark, monkeypatch):
    rows = [(k, f"t{k}", "ab"[k % 5 == 0], k) for k in range(3_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, name long")
    whole = mixing.mixed(documents).collect()
    monkeypatch.setattr(mixing, "STRETCH_BLOCKS", 7)
    assert mixing.mixed(documents).collect() == whole
    assert len({(x.mix_slot, x.mix_place) for x in whole}) == len(rows)


def test_columns_of_an_earlier_mix_are_replaced(spark):
    documents = spark.createDataFrame([(k, None, None, "old", -1) for k in range(50)], "doc_id long, text string, source string, Mix_Slot string, mix_place int")
    for rows in (documents, documents.limit(0)):
        again = mixing.mixed(rows)
        assert again.columns == ["doc_id", "text", "source", "mix_slot", "mix_place"]
        assert again.count() == rows.count()
    assert {x.mix_place for x in mixing.mixed(documents).collect()} == set(range(32))
