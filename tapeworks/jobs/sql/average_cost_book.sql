WITH replays AS (
    SELECT msg_key, list_reduce(
        list({
            held: CAST(if(buy_sell = 'B', quantity, -quantity) AS BIGINT), cost: price,
            closed: CAST(0 AS BIGINT), paid: CAST(0 AS DOUBLE), got: CAST(0 AS DOUBLE)
        } ORDER BY seq, partition_no),
        lambda book, trade: [
            {
                held: book.held + trade.held,
                cost: if(units = abs(trade.held), book.cost,
                         ((abs(book.held) - units) * book.cost
                          + (abs(trade.held) - units) * trade.cost) / abs(book.held + trade.held)),
                closed: book.closed + units,
                paid: book.paid + units * if(book.held > 0, book.cost, trade.cost),
                got: book.got + units * if(book.held > 0, trade.cost, book.cost)
            }
            FOR units IN [
                if(sign(book.held) = sign(trade.held), 0, least(abs(book.held), abs(trade.held)))
            ]
        ][1]
    ) AS book
    FROM priced_trades
    WHERE quantity > 0
    GROUP BY msg_key
)
SELECT msg_key, book.held AS net_qty, if(book.held = 0, NULL, book.cost) AS avg_cost,
       book.closed AS closed_qty, book.paid AS closed_cost, book.got AS closed_proceeds
FROM replays
