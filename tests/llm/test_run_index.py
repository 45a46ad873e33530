import random

import numpy as np

from webloom.llm.run_index import RunIndex


def test_repeats_match_brute_force():
    rnd = random.Random(2)
    for case in range(400):
        letters = ("a", "ab", "abcdefgh")[case % 3]
        texts = ["".join(rnd.choices(letters, k=rnd.randint(1, 40))).encode() for _ in range(rnd.randint(1, 9))]
        length, seen, expected = rnd.randint(1, 9), set(), []
        for text in texts:
            for start in range(len(text) + 1):
                window = text[start:start + length]
                expected.append(len(window) == length and window in seen)
                if len(window) == length:
                    seen.add(window)
        index = RunIndex(np.frombuffer(b"".join(texts), np.uint8), np.array([len(text) for text in texts]))
        assert index.repeats(length).tolist() == expected
