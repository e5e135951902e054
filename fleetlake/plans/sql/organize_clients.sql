SELECT * FROM client_rows
