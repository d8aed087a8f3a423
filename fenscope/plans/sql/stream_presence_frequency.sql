SELECT * FROM {presence_frequency}
