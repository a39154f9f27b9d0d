SELECT project, section_no, section AS components FROM sections ORDER BY project, section
