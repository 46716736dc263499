import pyarrow as pa

from ratings_engine.llm.words import AS_WRITTEN, FOLDED, PLAIN, pieces, sequences, word_hashes


def test_equal_words_have_equal_hashes_in_every_text():
    texts = pa.array(["a b  a", None, "", "b\ta", "ab"])
    hashes, offsets = word_hashes(texts, AS_WRITTEN)
    assert offsets.tolist() == [0, 3, 3, 3, 5, 6]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3]
    assert len(set(hashes.tolist())) == 3


def test_symbol_tables_fold_case_and_punctuation():
    for table, same in ((AS_WRITTEN, False), (FOLDED, False), (PLAIN, True)):
        hashes, _ = word_hashes(pa.array(["Word!", "word"]), table)
        assert (hashes[0] == hashes[1]) == same
    upper, lower = word_hashes(pa.array(["WORD word"]), FOLDED)[0]
    assert upper == lower


def test_words_can_be_compared_by_their_beginning():
    hashes, offsets = word_hashes(pa.array(["étables étaient", "été"]), PLAIN, 4)
    assert hashes[0] == hashes[1] != hashes[2] and offsets.tolist() == [0, 2, 3]


def test_sequences_stay_inside_their_text():
    hashes, offsets = word_hashes(pa.array(["a b c", "b c", "c", "a b c d"]), AS_WRITTEN)
    runs, at, bounds = sequences(hashes, offsets, 2)
    assert at.tolist() == [0, 1, 3, 6, 7, 8] and bounds.tolist() == [0, 2, 3, 3, 6]
    assert runs[0] == runs[3] and runs[1] == runs[2] == runs[4] and runs[5] not in runs[:5]


def test_pieces_cover_all_rows_and_a_slice_reads_its_own():
    batch = pa.record_batch([pa.array(["x" * 10, None, "y" * 100, "z"])], names=["text"])
    parts = list(pieces(batch, "text", 12))
    assert [t for p in parts for t in p.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert all(p.num_rows for p in parts)
