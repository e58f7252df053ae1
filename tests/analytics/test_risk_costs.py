from hashlib import sha256

from cardwatch.analytics.networks import card_risk_propagation
from tests.support.metrics import costs
from tests.support.rows import make_transaction, write_tables


def test_iterations_do_not_shuffle_card_numbers_or_terminal_ids(spark, tmp_path):
    # Synthetic ids that can't be compressed below 32 bytes each.
    ids = [sha256(bytes(n)).hexdigest() for n in range(2000)]
    folder = write_tables(
        tmp_path,
        fact_transactions=[
            make_transaction(key, terminal=key, card=key) for key in ids
        ],
    )
    shuffle_bytes = []
    for iterations in (1, 2):
        with costs(spark) as metrics:
            assert card_risk_propagation(spark, folder, iterations).count() == len(ids)
        shuffle_bytes.append(metrics.shuffled_bytes)
    assert shuffle_bytes[1] - shuffle_bytes[0] < 2 * 32 * len(ids)
