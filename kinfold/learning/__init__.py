"""Supervised learning of settings that are otherwise hand-tuned: edge filtering, threshold and clustering method.

Labeled pairs have the schema (label_id, src, dst, same_group, held_out). `same_group` is a human label indicating
whether the two vertices belong in the same cluster, or null if undecided. Held-out rows are used only for evaluation.
"""
