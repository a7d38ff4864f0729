"""Synthetic labelled credentials in the published token formats of widely used services.

Corpora rarely provide labels for these tokens, since they mostly leak without a ``token =`` prefix.
The examples are randomly generated from each format, so none of them is a real credential.
"""

import random
import string
from typing import NamedTuple

BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits
URL_SAFE = BASE62 + "-_"


class RandomSegment(NamedTuple):
    """A token segment of ``shortest`` to ``longest`` random characters from ``alphabet``."""

    alphabet: str
    shortest: int
    longest: int


# Published token formats by issuer, each a sequence of literal strings and random segments.
TOKEN_SHAPES = {
    "aws_temporary": ("ASIA", RandomSegment(BASE32, 16, 16)),
    "github_app": ("ghs_", RandomSegment(BASE62, 36, 36)),
    "github_fine_grained": (
        "github_pat_",
        RandomSegment(BASE62, 22, 22),
        "_",
        RandomSegment(BASE62, 59, 59),
    ),
    "github_oauth": ("gho_", RandomSegment(BASE62, 36, 36)),
    "github_personal": ("ghp_", RandomSegment(BASE62, 36, 36)),
    "gitlab_personal": ("glpat-", RandomSegment(URL_SAFE, 20, 20)),
    "google_api": ("AIza", RandomSegment(URL_SAFE, 35, 35)),
    "hugging_face": ("hf_", RandomSegment(string.ascii_letters, 34, 34)),
    "npm": ("npm_", RandomSegment(BASE62, 36, 36)),
    "slack_bot": (
        "xoxb-",
        RandomSegment(string.digits, 10, 13),
        "-",
        RandomSegment(string.digits, 10, 13),
        "-",
        RandomSegment(BASE62, 24, 24),
    ),
    "stripe_secret": ("sk_live_", RandomSegment(BASE62, 24, 99)),
}


def generate_examples(token_type: str, count: int, seed: int = 0) -> list[str]:
    """Generate synthetic tokens in one of the ``TOKEN_SHAPES`` formats, deterministically per seed."""
    rng = random.Random(f"{token_type}/{seed}")

    def render_segment(segment: str | RandomSegment) -> str:
        if isinstance(segment, str):
            return segment
        return "".join(
            rng.choices(
                segment.alphabet, k=rng.randint(segment.shortest, segment.longest)
            )
        )

    return [
        "".join(map(render_segment, TOKEN_SHAPES[token_type])) for _ in range(count)
    ]
