"""Naive reference implementations for logic that cannot be expressed in SQL."""


def edit_distance(source: str, target: str) -> int:
    distances = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_distances, distances = distances, [i]
        for j, target_char in enumerate(target):
            distances.append(
                min(
                    prev_distances[j] + (source_char != target_char),
                    prev_distances[j + 1] + 1,
                    distances[j] + 1,
                )
            )
    return distances[-1]


def roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return the probability that a positive row scores higher than a negative one, counting ties as 0.5."""
    min_rank, max_rank = {}, {}
    for rank, (score, _) in enumerate(sorted(scores_and_labels), 1):
        min_rank.setdefault(score, rank)
        max_rank[score] = rank
    ranks = [
        (min_rank[score] + max_rank[score]) / 2
        for score, is_positive in scores_and_labels
        if is_positive
    ]
    return (
        (sum(ranks) - len(ranks) * (len(ranks) + 1) / 2)
        / len(ranks)
        / (len(scores_and_labels) - len(ranks))
    )
