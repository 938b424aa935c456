-- Frequency table of (order status, order priority), NULL first.
SELECT o_orderstatus, o_orderpriority, COUNT(*) AS count FROM orders
GROUP BY o_orderstatus, o_orderpriority ORDER BY o_orderstatus NULLS FIRST, o_orderpriority NULLS FIRST;
