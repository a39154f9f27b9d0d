{{reconciled}}
