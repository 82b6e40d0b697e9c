import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from gridwind.llm.packing import pack_documents, plan_sequences

from .tables import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANK_FILE = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_plan_places_every_piece_within_the_size():
    rnd = random.Random(5)
    for size in (1, 7, 64, 1024):
        counts = Counter(rnd.randint(1, size) for _ in range(3000))
        plan = plan_sequences(dict(counts), size)
        placed = Counter()
        for filling, times in plan:
            assert sum(filling) <= size and times > 0
            for x in filling:
                placed[x] += times
        assert placed == counts
        least = -(-sum(k * n for k, n in counts.items()) // size)
        assert sum(t for _, t in plan) <= 1.02 * least + max(
            0, sum(n for k, n in counts.items() if 2 * k > size) - least) + 1


def test_two_pieces_replace_one_that_leaves_a_gap():
    # Greedy filling gives 6 + 3 and leaves 1; 2 + 2 instead of 3 leaves nothing.
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_packed_pieces_rebuild_the_documents(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ODD_TEXTS + ["short one"] * 40
    size = 64
    rows = pack_documents(documents(spark, texts), RANK_FILE, size).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // size)))
        assert [r.length for r in own[1:]] == [size] * (len(own) - 1)
        for r in own:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert sum(r.length for r in own) == len(ids)


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0), RANK_FILE).collect() == []
