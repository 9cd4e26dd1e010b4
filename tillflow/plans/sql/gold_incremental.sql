FROM $replay_from_bronze
