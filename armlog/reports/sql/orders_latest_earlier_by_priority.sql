SELECT o.o_orderkey, e.o_orderpriority AS priority, e.o_orderkey AS earlier_orderkey,
       e.o_orderdate AS earlier_date, e.o_totalprice AS earlier_price
FROM orders o LEFT JOIN (SELECT * FROM orders WHERE o_orderpriority IS NOT NULL) e
  ON e.o_custkey = o.o_custkey AND e.o_orderdate < o.o_orderdate
QUALIFY row_number() OVER (
    PARTITION BY o.o_orderkey, e.o_orderpriority ORDER BY e.o_orderdate DESC, e.o_orderkey DESC
) = 1
