SELECT * FROM rental_orders WHERE status = 'Ativo'
