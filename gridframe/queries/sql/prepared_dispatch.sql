SELECT * FROM merit_order_dispatch
