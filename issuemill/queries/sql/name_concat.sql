SELECT seq, components FROM flat
