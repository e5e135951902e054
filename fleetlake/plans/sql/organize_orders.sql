SELECT * FROM rental_orders
