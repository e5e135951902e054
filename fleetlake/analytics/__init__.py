"""Business reports on revenue, clients, fleet and staff, built from organized tables or the derived rentals."""
