"""Random texts for the tests."""

from __future__ import annotations

import random

# Made up for the tests: words that stand for natural text.
WORDS = ["stone", "river", "cloud", "amber", "fjord", "maple", "quiet", "lantern", "orbit", "velvet", "copper",
         "meadow", "harbor", "signal", "winter", "garden", "puzzle", "silver", "thunder", "willow", "ähre", "été"]


def prose(seed: int, n: int) -> str:
    """``n`` random words in lines of twelve."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + (str(rng.randrange(500)) if rng.random() < 0.6 else "") for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))
