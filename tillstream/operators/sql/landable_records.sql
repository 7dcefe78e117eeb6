SELECT {table_columns} FROM valid_messages
