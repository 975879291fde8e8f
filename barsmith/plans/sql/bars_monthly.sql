FROM $bars_all_cycles WHERE cycle = 'monthly'
