SELECT * FROM available_power
