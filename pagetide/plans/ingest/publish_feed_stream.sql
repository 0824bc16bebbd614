SELECT * FROM {{gate_messages}}
