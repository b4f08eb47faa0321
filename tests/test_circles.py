import itertools
import random

from pulsemill.operators.circles import find_message_communities
from tests.support import frame, to_sorted_tuples

MESSAGES_SCHEMA = "user_id BIGINT, receiver_id BIGINT"


def test_only_mutual_contacts_form_edges(spark):
    messages = [(1, 2), (2, 1), (2, 1), (2, 3), (4, 4), (4, 4), (None, 1), (1, None)]
    assert to_sorted_tuples(
        find_message_communities(frame(spark, messages, MESSAGES_SCHEMA))
    ) == [(1, 1, 1, 2), (2, 1, 1, 2)]


def test_long_chains_and_hubs_each_form_one_community(spark):
    shuffled = random.Random(12).sample(range(-150, 150), 300)
    ordered = list(range(1000, 1100))
    hub = 2500
    spokes = [n for n in range(2000, 3000) if n != 2500]
    edges = [*itertools.pairwise(shuffled), *itertools.pairwise(ordered)]
    edges += [(hub, spoke) for spoke in spokes]
    messages = frame(spark, edges + [edge[::-1] for edge in edges], MESSAGES_SCHEMA)

    expected = [(hub, 999, 2000, 1000), *((spoke, 1, 2000, 1000) for spoke in spokes)]
    for chain in (shuffled, ordered):
        endpoints = chain[0], chain[-1]
        expected += [
            (user, 1 if user in endpoints else 2, min(chain), len(chain))
            for user in chain
        ]
    assert to_sorted_tuples(find_message_communities(messages)) == sorted(expected)
