"""Made-up texts for the corpus tests."""
import random


def passages_of(seed, count, words, longest):
    """Made-up texts that share passages: slices of one long random text, some with a changed word."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é"[:rng.choice((2, 3, 4))] for i in range(words)]
    pool = [rng.choice(vocabulary) for _ in range(longest * 3)]
    texts = []
    for _ in range(count):
        own = []
        while not own or rng.random() < 0.6:
            at = rng.randrange(len(pool))
            own += pool[at:at + rng.randrange(longest)] + [rng.choice(vocabulary)]
        texts.append("".join(w + rng.choice((" ", " ", " ", "\n", "  ")) for w in own))
    return texts + ["", None, " \n ", "x" * 70_000, texts[0], texts[0], "one two three"]
