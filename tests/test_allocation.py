import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from retailstream.operators.allocation import allocate
from retailstream.operators.ordered import SLICE_ROWS_SETTING

LINE_SCHEMA = (
    "order_id long, seq long, sku_price decimal(16, 2), sku_num long, "
    "original_total_amount decimal(16, 2), final_total_amount decimal(16, 2)"
)

# Prices, original total, paid amount and the expected shares.
EXAMPLES = [
    (["40", "40", "40"], "120", "100", ["33.33", "33.33", "33.34"]),
    (["23", "23", "23", "0"], "69", "50", ["16.67", "16.67", "16.66", "0"]),
    (["0", "0"], "0", "5", ["5", "0"]),
    (["3", "4"], "0", "5", ["0", "0"]),
    (["10", "10"], "30", "10", ["3.33", "3.33"]),
    (["0.01", "-0.01"], "2", "1", ["0.01", "-0.01"]),
    ([None, "8"], "8", None, ["0", "0"]),
    (
        ["33333333333333.33", "66666666666666.66"],
        "99999999999999.99",
        "50000000000000.00",
        ["16666666666666.67", "33333333333333.33"],
    ),
]


def money(text):
    return None if text is None else Decimal(text)


def reference_shares(lines):
    """Compute the expected allocation with a plain Python loop over each order's lines."""
    shares, order_state = {}, {}
    for order_id, seq, price, quantity, original_total, paid in sorted(lines):
        running_gross, allocated_total, completed = order_state.get(
            order_id, (0, 0, False)
        )
        running_gross += price * quantity
        if running_gross == original_total and not completed:
            share, completed = paid - allocated_total, True
        else:
            with localcontext(prec=60):
                share = (
                    (price * quantity * paid / original_total).quantize(
                        Decimal("0.01"), ROUND_HALF_UP
                    )
                    if original_total
                    else 0
                )
        shares[seq] = (share, allocated_total)
        order_state[order_id] = (running_gross, allocated_total + share, completed)
    return shares


def collect_shares(allocated):
    return {
        row.seq: (row.final_detail_amount, row.earlier_final_detail_amount)
        for row in allocated.collect()
    }


@pytest.fixture(scope="module")
def random_lines():
    rng, lines = random.Random(3), []
    for order_id, size in enumerate([400] + [rng.randint(1, 6) for _ in range(150)]):
        items = [
            (Decimal(rng.choice([0, rng.randint(-50, 9999)])) / 100, rng.randint(1, 4))
            for _ in range(size)
        ]
        original_total = sum(
            price * quantity
            for price, quantity in items[: rng.randint(size // 2 + 1, size)]
        )
        paid = Decimal(rng.randint(0, 99999)) / 100
        seqs = sorted(rng.sample(range(10**9), size))
        lines += [
            (order_id, seq, *item, original_total, paid)
            for seq, item in zip(seqs, items)
        ]
    return lines


def test_allocates_expected_shares(spark):
    lines, expected = [], []
    for order_id, (prices, original_total, paid, shares) in enumerate(EXAMPLES):
        lines += [
            (order_id, seq, money(price), 1, money(original_total), money(paid))
            for seq, price in enumerate(prices)
        ]
        expected += map(money, shares)
    allocated = allocate(spark.createDataFrame(lines, LINE_SCHEMA)).orderBy(
        "order_id", "seq"
    )
    assert [row.final_detail_amount for row in allocated.collect()] == expected


def test_amounts_beyond_64_bits_stay_exact(spark):
    orders = [
        ("100.00", 10**15, "0.03", "0.02"),
        ("10000000.00", 1, "0.01", "20000000.00"),
        ("-99999999999999.99", 2**63 - 1, "99999999999999.97", "77777777.77"),
    ]
    lines = [
        (
            order_id,
            2 * order_id + line_index,
            Decimal(price),
            quantity,
            Decimal(original_total),
            Decimal(paid),
        )
        for order_id, (price, quantity, original_total, paid) in enumerate(orders)
        for line_index in range(2)
    ]
    with localcontext(prec=60):
        assert collect_shares(
            allocate(spark.createDataFrame(lines, LINE_SCHEMA))
        ) == reference_shares(lines)


def test_prices_with_more_decimals_are_not_rounded_before_multiplying(spark):
    lines = [
        (1, seq, Decimal("19.995"), 100, Decimal("3999"), Decimal("3000.01"))
        for seq in range(3)
    ]
    allocated = allocate(
        spark.createDataFrame(lines, LINE_SCHEMA.replace("16, 2", "20, 6"))
    )
    assert collect_shares(allocated) == reference_shares(lines)
    assert [row.is_last for row in allocated.orderBy("seq").collect()] == [
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("slice_rows", [9, 1_000_000])
def test_allocation_matches_reference_with_and_without_slicing(
    spark, configure, random_lines, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    assert collect_shares(
        allocate(spark.createDataFrame(random_lines, LINE_SCHEMA))
    ) == reference_shares(random_lines)


def test_incremental_allocation_resumes_from_previous_batch(spark, random_lines):
    lines = spark.createDataFrame(random_lines, LINE_SCHEMA)
    in_first_batch = F.col("seq") < 7 * 10**8
    first_batch = allocate(lines.where(in_first_batch))
    second_batch = allocate(lines.where(~in_first_batch), allocated=first_batch)
    assert collect_shares(first_batch) | collect_shares(
        second_batch
    ) == reference_shares(random_lines)
