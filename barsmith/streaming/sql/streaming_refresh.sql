FROM $bars_all_cycles
