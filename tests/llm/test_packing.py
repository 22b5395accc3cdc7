import os
from collections import defaultdict
from random import Random

import numpy as np
from tokenizers import Tokenizer

from cellwright.llm.packing import LONG_RUN, OpenBins, byte_encoder, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")  # the same vocabulary


def test_ids_match_the_tokenizer_definition(documents):
    whole = Tokenizer.from_file(DEFINITION)
    with open(PATH, "rb") as file:
        encode = byte_encoder(file.read())
    random = Random(1)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "it's", "don't", "A1b2", "…", "é", "漢字", "12 34", ".", "<|endoftext|>", "x"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(4000)]
    texts += [r.text or "" for r in documents.select("text").collect()]
    for text in texts:
        got = np.frombuffer(encode(text), "<u4").tolist()
        assert got == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_runs_of_one_kind_are_encoded_whole():
    whole = Tokenizer.from_file(DEFINITION)
    with open(PATH, "rb") as file:
        encode = byte_encoder(file.read())
    for run in (LONG_RUN - 1, LONG_RUN, LONG_RUN + 1, 1_500_000):
        for text in (" " * run, "a" + " " * run + "b", "\n" * run + "\x1c.", "x  " + "\t \n" * (run // 3) + " y  z"):
            assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_best_fit_uses_the_fullest_bin_that_has_room():
    bins = OpenBins(10, limit=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 6, 9, 4)] == [(2, 0), (3, 0), (4, 0), (3, 6)]  # bin 2 closed first


def check(table, rows, length):
    texts, whole = defaultdict(list), Tokenizer.from_file(DEFINITION)
    for r in table.select("doc_id", "text").collect():
        texts[r.doc_id].append([*whole.encode(r.text or "", add_special_tokens=False).ids, 0])
    taken, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 <= length and (r.piece == 0 or r.length == length)
        taken[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids))
    for spans in taken.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= length
    for key, found in texts.items():
        if len(found) == 1:
            assert np.frombuffer(b"".join(ids for _, ids in sorted(pieces[key])), "<u4").tolist() == found[0]
    assert sum(r.length for r in rows) == sum(len(ids) for found in texts.values() for ids in found)
    return len(taken), -(-sum(r.length for r in rows) // length)


def test_sequences_round_trip_and_are_full(documents):
    used, least = check(documents, pack_documents(documents, PATH).collect(), 2048)
    assert used <= least + 2


def test_odd_rows(odd_documents):
    check(odd_documents, pack_documents(odd_documents, PATH, length=64, open_bins=3).collect(), 64)
    assert pack_documents(odd_documents.limit(0), PATH).count() == 0
