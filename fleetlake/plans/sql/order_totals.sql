SELECT *, qt_dias * vl_total AS total_calculado FROM rental_orders
