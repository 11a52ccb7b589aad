"""An n-gram language model with Katz backoff (Katz, "Estimation of Probabilities from Sparse Data", 1987).

    P(w | h) = d(c) * c / total(h)             if (h, w) has count c > 0
               backoff(h) * P(w | shorter h)   otherwise, with backoff(h) = 1 for an unseen h

``d`` is the Good-Turing discount, and ``backoff(h)`` normalizes the probabilities for context ``h`` to sum to one. No
training n-grams are pruned. The model is stored in sharded tables, and each task holds at most one shard in memory.
"""

from barflow.llm.katz.model import KatzModel
from barflow.llm.katz.scoring import fit_and_score, score_documents

__all__ = ["KatzModel", "fit_and_score", "score_documents"]
